"""Named measures on the star schema, evaluated with slicers at query time and never persisted."""
