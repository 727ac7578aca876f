"""DataFrame operators: cleaning, splitting, ordering, profiles, effect models, corrections."""
