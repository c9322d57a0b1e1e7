"""Generic DataFrame operators, independent of the orders domain. All stay parallel under key skew."""
