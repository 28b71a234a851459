"""Models trained on hit data: scoring, segmentation, forecasting, recommendations and topics."""
