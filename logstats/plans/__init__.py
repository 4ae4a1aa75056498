"""Jobs over whole tables: each reads its inputs from a data folder and returns a DataFrame."""
