from seasonlake.cli import main

main()
