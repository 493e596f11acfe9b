"""Report and analysis plans over the star; each returns a lazy DataFrame."""
