"""Column expressions used inside jobs: lines, tokens and search terms of text; missing
values (null, and NaN in floating columns); parsing of weather-station feed lines."""
