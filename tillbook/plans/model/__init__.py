"""The reporting model: standard views, clean dimensions, the star schema and its measures."""
