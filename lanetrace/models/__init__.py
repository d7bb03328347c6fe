"""Position forecasters: distributed fitting and batch scoring."""
