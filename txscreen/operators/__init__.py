"""DataFrame -> DataFrame operators of the screen, reports, metrics and data seeding."""
