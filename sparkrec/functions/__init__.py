"""Column expressions: hash uniforms, histogram bins, similarity and error formulas."""
