"""The analyses: each public function takes ``(spark, root)``, reads the tables
stored below ``root`` and returns a lazy DataFrame."""
