"""Pure DataFrame transformations from raw rows to Silver tables and the star schema."""
