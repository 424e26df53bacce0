"""DataFrame operators: cleaning and audit, the trip-to-fare merge, reports and profiles."""
