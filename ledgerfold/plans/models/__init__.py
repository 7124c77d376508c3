"""Jobs that train on historical data and return predictions alongside held-out ground truth."""
