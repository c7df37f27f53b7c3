"""Plans: the model graph, storage layout, layer refreshes and their gates."""
