"""Generic DataFrame operators, independent of the broadband data model."""
