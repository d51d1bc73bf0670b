"""How jobs are laid out on a cluster: skewed joins, stored intermediates, concurrent actions."""
