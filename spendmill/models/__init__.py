"""Models for forecasting, response curves, budget reallocation and question routing."""
