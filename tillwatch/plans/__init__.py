"""Jobs that modify the warehouse. Each commits once and is safe to rerun."""
