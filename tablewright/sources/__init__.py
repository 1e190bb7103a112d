"""Reading the input tables with declared schemas, and writing versioned output tables."""
