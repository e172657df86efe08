"""Multi-step jobs: writing outputs, versioned snapshot publishing, end-to-end flows."""
