"""Column expressions: parsing text into dates and numbers, splitting and recoding text."""
