from layover.cli import main, get_public_functions
from layover.llm import jobs

if __name__ == "__main__":
    main(offered=get_public_functions([jobs]))
