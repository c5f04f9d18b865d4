"""Reports on historical readings for agencies, planners and researchers."""
