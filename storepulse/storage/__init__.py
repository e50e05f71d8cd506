"""Storage for results and intermediate tables that tolerates executor loss and job restarts."""
