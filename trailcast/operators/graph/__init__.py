"""Friend graph operators. None requires a user's full adjacency list in a single task."""
