"""DataFrame operators: cleaning, features, the star schema, checks and analyses."""
