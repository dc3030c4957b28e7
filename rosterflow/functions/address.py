"""Format and parse the user table's postal address: ``<number> <street>, <city>, <state>, <country>``."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    left,
    length,
    lit,
    octet_length,
    substring_index,
    trim,
    when,
)

ADDRESS_COMPONENTS = ("street", "city", "state", "country")

_SEPARATOR = ", "
_NULL_PLACEHOLDER = (
    "None"  # Stored in place of a component that the API returned as null.
)


def format_address(
    number: Column, street: Column, city: Column, state: Column, country: Column
) -> Column:
    """Concatenate the address components into a single line. The result is never null."""
    number, street, *location_components = (
        coalesce(component.cast("string"), lit(_NULL_PLACEHOLDER))
        for component in (number, street, city, state, country)
    )
    return concat_ws(_SEPARATOR, concat_ws(" ", number, street), *location_components)


def extract_address_component(address: Column | str, component_name: str) -> Column:
    """Return one of :data:`ADDRESS_COMPONENTS`, or null if it is missing or blank or the address is incomplete.

    Components are indexed from the end because the street may itself contain commas.
    """
    city_state_country = substring_index(address, _SEPARATOR, -3)
    street_length = length(address) - length(city_state_country) - len(_SEPARATOR)
    if component_name == "street":
        component = left(address, street_length)
    else:
        negative_index = ADDRESS_COMPONENTS.index(component_name) - len(
            ADDRESS_COMPONENTS
        )
        component = substring_index(
            substring_index(address, _SEPARATOR, negative_index), _SEPARATOR, 1
        )
    is_complete = octet_length(city_state_country) < octet_length(address)
    return when(
        is_complete & (component != _NULL_PLACEHOLDER) & (trim(component) != ""),
        component,
    )
