"""End-to-end jobs over a folder of input tables. Each public function takes (spark, folder)."""
