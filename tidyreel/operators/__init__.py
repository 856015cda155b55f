"""Generic DataFrame operators, independent of the customer and rental domain."""
