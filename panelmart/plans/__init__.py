"""Plans: the star, the marts, scoring, atomic rebuilds and incremental loads."""
