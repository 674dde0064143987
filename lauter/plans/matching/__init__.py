"""Entity resolution: identifying listings that refer to the same business."""
