"""Reusable relational building blocks: star joins, first orders, top-k, baskets."""
