"""Models trained on the data mart, using MLlib or plain joins and aggregations."""
