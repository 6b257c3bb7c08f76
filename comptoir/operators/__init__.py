"""Generic DataFrame operators with no retail logic. None sends a hot key to a single task."""
