"""Key skew profiling, hot key detection and salting."""
