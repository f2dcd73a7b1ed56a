"""Column expressions: civil time, WKT geometry and exact rolling statistics."""
