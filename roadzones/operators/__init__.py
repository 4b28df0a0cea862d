"""Generic geometry and graph operators for DataFrames, independent of the speed limit logic."""
