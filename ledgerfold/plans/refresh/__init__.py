"""Jobs that refresh the merchant table from staging transactions."""
