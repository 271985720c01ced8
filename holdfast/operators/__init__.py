"""Generic DataFrame operators, independent of the application's tables."""
