"""HTML boilerplate removal: classify text blocks with a small recurrent network (Leonhardt et al., 2020)."""
