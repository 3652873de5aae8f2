"""Sources: the landing area, raw snapshot records and the long dataset."""
