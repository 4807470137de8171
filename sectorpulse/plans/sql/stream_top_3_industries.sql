SELECT ranking.*, now AS as_of FROM ranking, clock
