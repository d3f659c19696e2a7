"""Generic DataFrame operators, independent of the data lake: parsing, spatial and temporal joins, ranking, graphs."""
