"""Generic DataFrame operators that take their columns as parameters and tolerate hot keys."""
