"""User analytics: timelines, segmentation, sampling and audience sizes."""
