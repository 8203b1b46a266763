"""Trip-warehouse jobs built from the generic operators: raw loads, the star
schema, staged and zoned models, reports, snapshot loads and imputation."""
