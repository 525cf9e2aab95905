"""Named jobs over a landing folder: each takes (spark, root, **parameters)
and returns a lazy DataFrame."""
