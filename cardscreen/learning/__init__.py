"""Models trained on transaction history: fraud scoring, spending limits, segmentation and anomaly detection."""
