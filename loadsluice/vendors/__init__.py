"""Tables maintained from the three vendor feeds: directory, claims and rates."""
