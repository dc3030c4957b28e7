"""Models trained on the tables: duplicate detection, country inference, traffic and bot sign-up detection."""
