"""Models trained on events: fraud and conversion scoring, anomaly detection, segmentation and recommendations."""
