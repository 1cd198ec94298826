"""Biopsy study: identify the cell measurements that distinguish malignant from benign samples."""
