"""Column expressions for the rating scale, dates, genres, line parsing, hashing and error metrics."""
