"""Prediction and segmentation jobs. Each records its evaluation metrics in its entry's notes."""
