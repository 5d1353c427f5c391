"""Operating plan processing and the tracker that reconciles plan line statuses."""
