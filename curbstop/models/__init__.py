"""Models that estimate missing coordinates, reading cycles, crew zones and likely devices from the records."""
