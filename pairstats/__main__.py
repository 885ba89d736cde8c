from pairstats.cli import main

main()
