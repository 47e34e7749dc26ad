"""``DataFrame -> DataFrame`` operators: projections, profiles, data-quality rules, current rows."""
