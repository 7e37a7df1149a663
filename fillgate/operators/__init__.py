"""Generic DataFrame transformations, independent of the price and country datasets."""
