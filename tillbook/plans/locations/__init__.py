"""Jobs that repair, update and audit the location dimension."""
