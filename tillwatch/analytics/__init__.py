"""Follow-up analyses for investigators: activity, exposure, networks and estimates."""
