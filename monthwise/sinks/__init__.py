"""Writers of the library's outputs: the long dataset, the star and its copies."""
