"""Generic DataFrame operators: columns and keys are arguments, nothing is domain-bound."""
