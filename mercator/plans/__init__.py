"""Plans: building and refreshing the store, routing questions, bundles and jobs."""
