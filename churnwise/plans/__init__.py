"""Jobs over the warehouse tables: each takes (spark, root folder of the
tables) and returns the result DataFrame, lazily planned."""
