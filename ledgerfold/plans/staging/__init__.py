"""Jobs that prepare staging for a refresh: keys, cleaning, file layouts and slice plans."""
