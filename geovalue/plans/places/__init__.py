"""Points of interest (POIs): selection from map features and counts around positions."""
